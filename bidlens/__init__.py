"""bidlens: features and write-back for parcel-shipping contract bids on Spark."""

__version__ = "0.1.0"
