"""Storage layer: the warehouse and the scratch space shared by all executors."""
