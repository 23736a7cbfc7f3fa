"""Readers, decoders and writers of the message, delay-log, weather, calendar and scored tables."""
