"""Data sources and sinks: tables, dumps, documents, the weather service and email."""
