"""Reports on the vehicle and retail businesses. Each reads the sources and returns a DataFrame without publishing."""
