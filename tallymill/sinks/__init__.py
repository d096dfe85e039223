"""Writers that commit atomically, so failures and reruns never corrupt the output."""
