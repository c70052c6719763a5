"""Reading landed feeds and table folders, and the versioned table store the jobs write to."""
