"""Sources and sinks: warehouse tables, versioned tables, topics, landing zones and files."""
