"""Jobs that process polygon layers and assign events to polygons."""
