"""Query plans for orders, invoice lines, customers and suppliers."""
