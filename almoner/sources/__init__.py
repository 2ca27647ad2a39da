"""I/O for reading deliveries, writing warehouse tables and persisting intermediate results to shared storage."""
