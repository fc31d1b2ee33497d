"""The star schema over the store and the standard reports built on it."""
