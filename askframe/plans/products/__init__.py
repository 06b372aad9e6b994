"""A product catalogue stored as JSON documents."""
