"""Table readers, record and message decoding, and sinks."""
