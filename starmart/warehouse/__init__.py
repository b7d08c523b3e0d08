"""Jobs that create, fill, extend, empty and publish the stored warehouse."""
