"""Storage layer: catalog tables, the warehouse that groups them, and shared scratch space."""
