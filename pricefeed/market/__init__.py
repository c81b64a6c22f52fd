"""Price statistics per fuel across all stations. Functions take accepted, typed observations."""
