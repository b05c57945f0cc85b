"""DataFrame -> DataFrame operators. No input or output happens here."""
