"""Readers: landed tables, typed CSV, monthly file windows and JSON documents."""
