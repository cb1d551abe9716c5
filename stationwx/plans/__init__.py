"""Composed jobs: the SQL surface, text exports, and one entry function per job."""
