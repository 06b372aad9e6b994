"""Hotel bookings."""
