"""Jobs taking a session and the folder of warehouse tables, one per query."""
