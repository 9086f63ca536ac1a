"""Readers: sales exports, load files, workbooks and lakehouse schema listings."""
