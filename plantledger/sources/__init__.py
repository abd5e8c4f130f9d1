"""Readers and writers: project tables, delimited text and spreadsheet workbooks."""
