"""Sinks: SQL tables through JDBC or DB-API connections, and topic folders."""
