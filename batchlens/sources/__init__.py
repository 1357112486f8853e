"""Sources and sinks: landing listings, CSV batches, table writes, exports and consume-once ingestion."""
