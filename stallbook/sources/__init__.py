"""Read exports, publish tables and materialize intermediate results in shared storage."""
