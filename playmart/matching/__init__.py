"""Match logged tracks to catalogue songs by title, artist and length."""
