"""Sources and sinks: file folders, the message CSV export, photos and the detections CSV."""
