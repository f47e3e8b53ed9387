"""Jobs that modify stored shop tables while enforcing their constraints."""
