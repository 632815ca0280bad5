"""Pipeline jobs. Each reads the warehouse output of upstream jobs and is safe to rerun."""
