"""DataFrame-to-DataFrame operators over friend lists, profiles and the change log."""
