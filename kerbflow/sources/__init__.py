"""Data sources: stored tables, Kafka and archived message logs."""
