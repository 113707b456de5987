"""Graphs and models learned from listening behaviour."""
