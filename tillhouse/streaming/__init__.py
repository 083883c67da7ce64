"""Tables updated incrementally by Structured Streaming as loads are appended to Bronze."""
