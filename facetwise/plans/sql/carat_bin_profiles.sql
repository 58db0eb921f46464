$size_bands
