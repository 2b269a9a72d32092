"""Typed readers of the platform exports, staging loads and sinks."""
