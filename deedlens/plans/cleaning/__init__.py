"""Transform raw extract records into typed sales."""
