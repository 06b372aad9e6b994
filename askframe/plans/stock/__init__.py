"""Jobs for warehouse, stock and shipment data exported as JSON files."""
