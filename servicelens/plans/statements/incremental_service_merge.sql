-- incremental_service_merge: the streamed merge ends equal to the batch merge; /*job*/ markers stand for that job's statement.
/*merge_services*/
