"""Jobs that keep results current while the rental log streams in."""
