"""Analytics and reports. Most take a ``Star``, either stored or derived on the fly."""
