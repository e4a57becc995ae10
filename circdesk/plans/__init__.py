"""Plans: the warehouse that owns the stored tables, and the jobs run over it."""
