"""Table readers and writers, and decoding of saved query-result documents."""
