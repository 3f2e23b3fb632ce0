"""Column expressions: value types, COPY CSV framing and converters. None of them runs a job."""
