"""Table loading, FITS decoding, CSV staging and export, the count store and landing listings."""
