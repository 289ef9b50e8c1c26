"""DataFrame-to-DataFrame operators over posts, profiles, model outputs and annotations."""
