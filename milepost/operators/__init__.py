"""DataFrame-to-DataFrame operators of the award rules."""
