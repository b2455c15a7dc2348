"""Power spectra and radio channel health."""
