"""The warehouse models and checks as DataFrame-to-DataFrame functions."""
