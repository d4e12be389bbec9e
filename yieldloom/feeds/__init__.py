"""Decoders that convert raw feed replies to typed rows. Each handles any number of polls at once."""
