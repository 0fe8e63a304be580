"""DataFrame-to-DataFrame operators for sensor readings and pickup trips."""
