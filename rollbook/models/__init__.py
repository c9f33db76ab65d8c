"""Models trained on attendance and assessment data. Each is persisted for later scoring."""
