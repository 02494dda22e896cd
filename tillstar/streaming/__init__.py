"""The transaction message stream: publishing, decoding, per-minute counts and reports."""
