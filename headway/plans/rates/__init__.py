"""Progress rates (the share of students who met their growth target) by various dimensions."""
