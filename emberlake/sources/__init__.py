"""Readers and writers: declared table schemas, file formats and codecs, raw log and trip
record parsing."""
