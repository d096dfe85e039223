"""Request, command and reply processing for the guitar store and the player registry."""
