"""Readers and writers: table folders, landed frame files, topic folders and sinks."""
