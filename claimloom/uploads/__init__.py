"""Load, validate and profile user-uploaded text files."""
