"""Query plans for a film rental chain: catalogue, inventory, rentals and payments."""
