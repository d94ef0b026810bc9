"""DataFrame -> DataFrame operators of the carbon-intensity model."""
