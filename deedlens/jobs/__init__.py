"""Jobs that read from and write to storage. Each is safe to rerun if interrupted at any point."""
