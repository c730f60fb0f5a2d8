"""Load plans: batch jobs that write to the warehouse, and the utilities that make them safe to rerun."""
