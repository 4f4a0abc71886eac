"""Readers for booking tables and raw CSV export lines."""

from cabwise.sources.tables import read_booking_files, read_booking_updates, read_bookings, require_columns

__all__ = ["read_booking_files", "read_booking_updates", "read_bookings", "require_columns"]
