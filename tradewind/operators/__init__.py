"""DataFrame -> DataFrame transforms; each works on batch input, most also on streams."""
