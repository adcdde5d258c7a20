"""Data sinks: checkpointed stream outputs and message topics."""
