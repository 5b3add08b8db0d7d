"""DataFrame-to-DataFrame operators of the pharmacy order system."""
