"""Data operators of the bid-pricing stages, as DataFrame-to-DataFrame functions."""
