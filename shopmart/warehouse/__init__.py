"""Sales star schema: watermark-based incremental loads, CDC corrections and reports."""
