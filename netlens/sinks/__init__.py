"""Writers for state tables, exports and versioned publications."""
