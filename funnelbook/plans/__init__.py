"""The batch jobs, by subject. Each takes a session and a source and declares its result as a DataFrame plan."""
